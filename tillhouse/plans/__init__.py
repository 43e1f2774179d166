"""The warehouse jobs, one subpackage per layer or audience."""
