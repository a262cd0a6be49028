"""Batch jobs by domain; each job is a function (spark, root) returning a DataFrame."""
