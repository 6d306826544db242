"""Writers: lake files, warehouse tables and layouts, databases."""
