"""Named jobs over a folder of input tables.

Every job is a function ``(spark, data_dir, ...) -> DataFrame``.  Jobs that
must leave a table behind write it to a :class:`~tarmac.sources.store.TableStore`
(by default one kept beside the session's checkpoints and keyed by the input
folder) and return the rows read back from it.
"""
