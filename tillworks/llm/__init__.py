"""Prepare text corpora for language model training.

| Module            | Purpose                                                                |
|-------------------|------------------------------------------------------------------------|
| `warc`            | Metadata and plain-text extraction from archived responses             |
| `main_text`       | Main content extraction and per-host boilerplate removal               |
| `language`        | Language identification and filtering                                  |
| `quality`         | Importance resampling towards documents labelled as high quality       |
| `licenses`        | Detection of licence notices and identifier tags                       |
| `jaccard`         | Exact and near-duplicate grouping                                      |
| `substrings`      | Removal of passages duplicated from earlier documents                  |
| `fingerprints`    | Whole-text fingerprints, span equality and longest common extensions   |
| `decontamination` | Detection of benchmark contamination in training text                  |
| `search`          | BM25 document retrieval                                                |
| `suffix_tree`     | Document probability under a variable-order model                      |
| `bpe`             | BPE encoding and decoding                                              |
| `alignment`       | Byte-level token alignment between two tokenizers                      |

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need its dependencies installed, but not tillworks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
