"""Jobs that read the project's tables and compose the operators into answers.

Every job is a function of ``(spark, root)`` where ``root`` is the folder
holding the tables; it returns a lazy DataFrame.
"""
