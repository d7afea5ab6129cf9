"""The jobs: one function per published result, each a DataFrame plan."""
