"""Streaming jobs that incrementally update a stored table as new files arrive.

Results do not depend on arrival order or micro-batch boundaries. Late rows are never dropped, so
none of the jobs sets a watermark. Each job resumes after a restart without losing or duplicating
rows.
"""
