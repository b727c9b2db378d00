-- Every listing row, written in bounded files and read back.
SELECT * FROM transfer_listings
