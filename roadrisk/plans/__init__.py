"""End-to-end screening plans composed from the operators."""
