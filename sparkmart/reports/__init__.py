"""Dashboard tables that report shop and news metrics side by side without joining the datasets."""
