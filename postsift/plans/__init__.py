"""Jobs over the project's tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a DataFrame; the caller chooses the sink. Where a job's
result can be stated in SQL, the SQL sits beside it as a constant named for
what it computes, over views named after the tables.
"""
