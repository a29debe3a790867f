"""Built-in queries. Each takes a session and a folder of input tables, and returns a DataFrame.

They apply the library's operators and jobs to the tables in `pitchdex.sources.tables`. Any output
they write goes to a new scratch folder; call the jobs in `pitchdex.plans` for durable output.
"""
