"""Column expressions that run in the JVM.

They take column names or SQL snippets. Long expressions are written as SQL text because each
``Column`` operator costs a round trip to the JVM, which adds up to seconds over a job's plans.
"""
