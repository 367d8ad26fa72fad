"""Column-level helpers: keys, geometry tests, proportion transforms, formats
and distribution functions, all built from JVM-side Spark expressions."""
