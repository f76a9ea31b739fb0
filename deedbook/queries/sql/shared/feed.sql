SELECT * FROM sale_feed
