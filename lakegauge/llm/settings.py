"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from lakegauge.llm.mixing import MixtureConfig, TargetShares

MIN_COSINE_SIMILARITY = 0.98
SHINGLE_LENGTH = 3
MAX_HAMMING_DISTANCE = 2
SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.7

# Domain for documents labelled as low quality. Other labelled documents use their language.
JUNK_DOMAIN = "junk"
MAX_DOMAIN_EXAMPLES = 20_000

# Downweight large sources and languages relative to small ones, and limit junk to a small share.
MIXTURE = MixtureConfig(
    sources=TargetShares(exponent=0.5),
    domains=TargetShares({JUNK_DOMAIN: 0.03}, exponent=0.7),
)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
