"""Column expressions for text, timestamps and amounts. All but the Arrow UDFs run in the JVM."""
