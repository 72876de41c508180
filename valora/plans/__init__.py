"""Whole jobs: each reads the drug tables from a folder and returns a DataFrame.

Every job function takes ``(spark, data_folder)``; jobs that store a table
write it under the session's shared folder (see ``valora.session``) and return
it read back.
"""
