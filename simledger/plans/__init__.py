"""Job entry points. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that require raw feeds name the input ``stage_dir``. Jobs that name it ``folder`` accept either
a staging directory or a warehouse.

Jobs that write output also take ``target``, the destination warehouse. If it is omitted, they write
to scratch space, which lasts for the lifetime of the application.
"""
