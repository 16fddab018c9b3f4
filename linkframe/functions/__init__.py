"""Column expressions for text, phonetics, blocking values and comparisons. All of them run in the JVM."""
