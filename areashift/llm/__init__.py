"""Operators that prepare text corpora for training language models. The rest of the library does not depend on them.

Every operator returns an empty DataFrame for empty input. Other edge cases are covered in each operator's docstring.
"""
