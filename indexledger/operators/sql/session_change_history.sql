SELECT * FROM refined
