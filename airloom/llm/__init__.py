"""Text preprocessing for language models: cleaning, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with `doc_id` and `text` columns. They read only the columns
listed in their docstrings, so additional columns can have any name. Rows with the same ID are
assumed to be duplicates.
"""

from pyspark import cloudpickle

import airloom

# Serialize task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(airloom)
