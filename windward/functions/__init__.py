"""Column expressions (``Column -> Column``); all run inside the JVM."""
