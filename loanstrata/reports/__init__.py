"""Dashboard metrics, computed from silver so that they reconcile with the marts."""
