"""Column expressions composed from Spark built-in functions, so they run entirely in the JVM."""
