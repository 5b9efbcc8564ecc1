"""Operators that prepare text corpora for language-model training.

Each module holds one operator: ``near_copies``, ``benchmark_overlap``,
``language_model``, ``language_id``, ``toxicity``, ``token_counts``,
``vector_search``, ``license_scan``, ``line_templates``, ``source_mix``,
``spelling_variants``, ``byte_bpe`` and ``phrase_mining``.
"""

import hirelens
from pyspark import cloudpickle

# Executors need no copy of this package: functions that run there are sent whole.
cloudpickle.register_pickle_by_value(hirelens)
