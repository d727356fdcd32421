"""Jobs: each reads the stored tables from a folder and runs one operator.

Every job takes ``(spark, tables_dir)`` plus optional parameters and
returns a lazy DataFrame; jobs that must write tables write them under a
fresh folder of the session's checkpoint root and return what they wrote.
"""
