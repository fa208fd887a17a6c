"""cratedig: a PySpark engine for music-catalog crawl data.

Landed REST responses (playlists, albums, tracks) become flat tables; playlists
are expanded to every track of every album they touch, enriched with track
documents and summarised.  Every operator is a function from DataFrames to
DataFrames, so any number of playlists runs in one Spark plan.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run in tasks (the fetch loop, the
# name normaliser) are shipped to workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
