"""Column expressions that use only built-in Spark functions, so they benefit from code generation.

Each takes column names or SQL expressions as strings. Building SQL strings costs one JVM call per
function, whereas composing ``Column`` objects costs hundreds, and these expressions are in every plan.
"""
