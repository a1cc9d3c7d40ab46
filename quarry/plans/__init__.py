"""End-to-end jobs, one module per domain.

Every job is a function ``job(spark, data_dir, ...)`` that reads the raw tables from
``data_dir``, performs its writes (when it has any) and returns its result as a
DataFrame.  Jobs that write read their result back from what they wrote, so the returned
DataFrame never recomputes the job.
"""
