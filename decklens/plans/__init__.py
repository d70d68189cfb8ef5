"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, data_dir)`` plus keyword parameters, reads the tables it needs
from ``data_dir`` and returns a DataFrame; jobs that keep state write it under the store
folder (see ``decklens.session.dataset_store``).
"""
