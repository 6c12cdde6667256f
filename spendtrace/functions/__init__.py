"""Column expressions. All use Spark's built-in functions, so they run inside the JVM.

Operands are SQL strings, usually just a column name. Each expression is then sent to Spark in one
call instead of one per operator, which keeps micro-batch planning time low.
"""
