"""Jobs and reports composed from the operators: processed layer, marts, reports, lake loads."""
