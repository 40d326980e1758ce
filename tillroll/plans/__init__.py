"""Runnable jobs: each loads its inputs and returns a result DataFrame.

Most functions here take ``(spark, data_dir)`` (plus keyword parameters with the
documented defaults) and read the named parquet tables of ``data_dir``. The jobs
over landed files (:mod:`tillroll.plans.jobs`, :mod:`tillroll.plans.incremental`)
take input and output locations instead and return a :class:`JobResult` or the
current table.
"""
