"""DataFrame-to-DataFrame operators: rollup, run planning, versions, reports and checks."""
