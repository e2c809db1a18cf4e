SELECT * FROM registry_listings
