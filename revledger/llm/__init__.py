"""Preparing text corpora for language-model training: dedup, mixing, scoring and packing on Spark."""

import sys

from revledger.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
