"""Column expressions: tokenizers, parsers and encoders.

Everything here returns a ``Column`` (or adds columns to a DataFrame) built
from Spark's own functions, so it runs inside whole-stage code generation
with no Python worker.
"""
