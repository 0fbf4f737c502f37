"""The shop's models: staging views, marts, incremental refresh, builds and history."""
