"""Preparing a text corpus for training language models.

Spark partitions and shuffles the work, and NumPy does the arithmetic inside tasks on chunks of
bounded size. Operators that judge rows one by one add their result columns to the input, replacing
any of the same name, and need no shuffle.
"""

from tallyhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
