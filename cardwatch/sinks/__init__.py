"""Writers for warehouse tables and report exports."""
