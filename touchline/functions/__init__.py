"""Column expressions and naming rules that perform no I/O or shuffles themselves."""
