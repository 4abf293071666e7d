"""Column expressions for months, product and province codes, money and text. All run in the JVM."""
