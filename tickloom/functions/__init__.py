"""Column expressions. Nothing in this package reads data or starts a job.

The long formulas are written as SQL text: every call on a Python `Column` is a trip to the JVM, and building
the standard indicators call by call takes more than a second.
"""
