"""DataFrame-to-DataFrame operators over play logs, sessions and daily series."""
