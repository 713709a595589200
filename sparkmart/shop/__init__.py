"""E-commerce models: sessions, orders, channels, products and customers."""
