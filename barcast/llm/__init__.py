"""Text corpus preparation for language-model training.

Each operator has its own module, and ``queries`` runs them over the standard corpus tables.
Unless documented otherwise, null text is treated as empty, texts are not truncated, empty input
produces empty output, and a result column replaces an input column of the same name.
Nothing else in the library depends on this package.
"""
