"""News site models covering impressions, clicks and reader retention."""
