"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Both are nullable, and ids need not be unique.
"""

from bestiary.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
