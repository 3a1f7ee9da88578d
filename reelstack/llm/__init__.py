"""Training-data preparation: fingerprints, quality, decontamination, packing, secrets,
near-duplicate joins, line deduplication, sharding, language identification, archives, hard negatives,
manifests and licence notices.

Each module is one operator over a documents (or pages) DataFrame. Functions that run in
Spark's Python workers are shipped by value, so executors need only numpy, pyarrow and, for
packing, the ``tokenizers`` package.
"""

from reelstack.session import ship_by_value

ship_by_value(__name__)
