"""Column expressions that run in the JVM, independent of the session's ANSI mode and time zone."""
