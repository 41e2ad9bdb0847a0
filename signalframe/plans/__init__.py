"""Ready-to-run jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame.  Jobs with side effects (written
tables, saved models, stream checkpoints) keep them below the shared work
folder described in ``signalframe.session``.
"""
