"""Sources and sinks: declared-schema readers, the clean event table and the stores."""
