"""Reports and jobs built from the operators: funnels, KPI reports, parsing, segments."""
