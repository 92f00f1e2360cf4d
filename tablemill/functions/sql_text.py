"""SQL fragment builders. Parsing an expression with hundreds of terms is much faster than chaining Column calls."""


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Return a SQL double literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def string_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded so it needs no escaping and is safe from variable substitution."""
    return f"string(X'{value.encode().hex()}')"
