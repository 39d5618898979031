"""DataFrame operators of the screening method, composable with ``DataFrame.transform``."""
