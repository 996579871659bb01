"""Batch jobs.

A job takes a session and the folder that holds the tables. It reads them, hands them to a function
of DataFrames, and returns the result. That function stands beside the job or in ``operators``, and
serves just as well for one day's rows or for rows from another source.

A job that writes also takes ``output_dir`` and returns what it wrote, as read back. Without that
folder it writes to scratch space.
"""
