"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package.
"""

from tabwright.session import register_pickle_by_value

register_pickle_by_value(__name__)
