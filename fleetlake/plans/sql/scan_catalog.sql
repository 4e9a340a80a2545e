-- Every stored segment document.
SELECT * FROM segments
