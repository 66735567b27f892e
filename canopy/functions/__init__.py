"""Column expressions shared by the operators. All run inside the JVM."""
from canopy.functions.text import collapse_whitespace, preview, normalize_question, question_tokens, py_repr

__all__ = [
    "collapse_whitespace",
    "preview",
    "normalize_question",
    "question_tokens",
    "py_repr",
]
