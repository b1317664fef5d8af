from conftest_llm import empty, odd

__all__ = ["empty", "odd"]
