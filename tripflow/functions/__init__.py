"""Column-level building blocks: pure `Column -> Column` functions that stay in codegen."""
