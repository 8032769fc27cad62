"""Column-level functions: decoding, the gap policy, time text and record encoding."""
