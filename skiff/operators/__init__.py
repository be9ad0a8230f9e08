"""DataFrame transforms, one module per workload."""
