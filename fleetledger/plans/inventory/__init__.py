"""The daily snapshot load: current-state tables for dashboards, and history with a retention period."""
