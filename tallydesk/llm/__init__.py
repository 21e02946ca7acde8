"""Text corpus preprocessing for language model training.

Cleaning: ``main_text``, ``language``, ``toxicity``, ``simhash``, ``substrings``, ``suffix_dedup``
and ``decontamination``. Tokenization: ``token_totals``, ``token_files``, ``packing`` and
``alignment``. Search: ``top_k`` and ``lexical_search``.

Documents are rows with a long ``doc_id`` and a string ``text``. Both columns may contain nulls and
duplicates; each operator documents how it handles them. The code is pickled by value and shipped
with each task, so executors need its third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
