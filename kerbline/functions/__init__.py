"""Row-level column expressions for trips. All are evaluated in the JVM, without Python UDFs."""
