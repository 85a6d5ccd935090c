"""The crash jobs: each takes ``CrashTables`` and returns a lazy DataFrame."""
