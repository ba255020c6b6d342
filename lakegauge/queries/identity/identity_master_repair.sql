${repaired}
